"""Reports on revenue, demand and the fleet."""
