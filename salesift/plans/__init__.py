"""Sales business logic as DataFrame transformations. Nothing here publishes output."""
