"""Sources and sinks: the sales topic, the document collection, the generator."""
