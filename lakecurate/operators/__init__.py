"""DataFrame -> DataFrame operators of the registry lake."""
