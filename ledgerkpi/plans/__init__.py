"""Query plans over a delivery root and the runners that write their tables."""
