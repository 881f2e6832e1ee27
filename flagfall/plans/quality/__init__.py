"""Quality of play: errors, game stages, and how well evals and ratings predict results."""
