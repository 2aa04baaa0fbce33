"""Domain-agnostic DataFrame operators. Each tolerates skew from a single hot key."""
