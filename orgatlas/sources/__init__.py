"""Data sources and sinks: input tables, feed files, the register, the store and exports."""
