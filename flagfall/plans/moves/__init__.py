"""Tables with one row per move, built from archived games or from the live feed."""
