"""Data sources and sinks: export files, phone lists, the archive and the warehouse."""
