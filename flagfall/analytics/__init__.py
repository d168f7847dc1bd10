"""Reports on demand, fares, geography, weather and events, built from conformed trips."""
