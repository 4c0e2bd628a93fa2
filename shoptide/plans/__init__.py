"""Named jobs over an input folder of exported topics and config tables."""
