"""DataFrame -> DataFrame operators; every one works on tables, and the stateless
ones on streams too."""
