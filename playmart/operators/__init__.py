"""DataFrame -> DataFrame operators: the star build, keys, checks, sessions, graphs, sketches."""
