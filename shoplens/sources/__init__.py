"""Reading raw landing tables and managing warehouse tables and stores."""
