"""Input tables, text files and folder listings; text sinks."""
