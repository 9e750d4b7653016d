"""Sources and sinks: warehouse tables, landed CSV files and HTTP feeds."""
