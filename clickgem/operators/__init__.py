"""DataFrame -> DataFrame jobs of the warehouse."""
