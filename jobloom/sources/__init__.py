"""Read sources and publish sinks."""
