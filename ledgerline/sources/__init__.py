"""Table loading, file sources and sinks, and the versioned table store."""
