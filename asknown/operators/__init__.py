"""DataFrame transformations that turn change events into states, fact rows and versions."""
