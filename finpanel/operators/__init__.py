"""DataFrame -> DataFrame steps of the ratio method."""
