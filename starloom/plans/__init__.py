"""The warehouse model: staging, dimensions, fact, marts, reports and checks over order lines."""
