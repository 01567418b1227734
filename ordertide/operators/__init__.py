"""DataFrame -> DataFrame transforms, shared by batch runs and streaming queries."""
