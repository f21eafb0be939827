"""Load jobs that read a feed or stored tables and write warehouse tables."""
