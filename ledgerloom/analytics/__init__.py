"""Business reports, estimates and models over the marts."""
