"""Sources and sinks: stored tables, raw CSV lines, generated samples, CSV
exports, the database order table and the saved model bundle."""
