"""Pipeline jobs. Each reads its sources, applies operators, and publishes or exports the result."""
