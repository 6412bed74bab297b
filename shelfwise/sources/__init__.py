"""Sources and sinks: input tables, the raw layer, staging tables, cursors and the quality log."""
