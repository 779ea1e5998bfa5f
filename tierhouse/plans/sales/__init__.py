"""Jobs for point-of-sale data and the city lookup used to validate sale locations."""
