"""Jobs that modify warehouse tables: write, audit the control totals, then publish."""
