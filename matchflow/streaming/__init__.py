"""Running the windowed team-goals aggregate as Structured Streaming queries."""
