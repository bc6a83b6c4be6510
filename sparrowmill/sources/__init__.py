"""Reading inputs and writing outputs, on any file system that the session can reach."""
