"""State stores updated by deliveries and streams at a cost proportional to the change size."""
