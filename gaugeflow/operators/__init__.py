"""DataFrame transformations that are parameterised by column name and perform no file I/O."""
