"""DataFrame -> DataFrame operators of the detection and health paths."""
