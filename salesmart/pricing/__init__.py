"""Product versions and list prices over time, and how sales relate to them."""
