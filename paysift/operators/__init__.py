"""DataFrame -> DataFrame operators: validation, Silver, Gold, velocity, routing, reports."""
