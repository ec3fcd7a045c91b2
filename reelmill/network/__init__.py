"""The collaboration network of directors and actors who work on the same movies."""
