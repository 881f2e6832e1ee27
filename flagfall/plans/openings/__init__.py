"""Opening and position jobs. These use move lists, so games without comments are included."""
