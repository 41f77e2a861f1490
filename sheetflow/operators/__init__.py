"""DataFrame -> DataFrame steps; none of them knows the sales schema."""
