"""Jobs and ready-made reports composed from the operators."""
