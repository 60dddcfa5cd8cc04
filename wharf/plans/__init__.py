"""Planning from the source's column catalog: routes, binary columns, types, splits."""
