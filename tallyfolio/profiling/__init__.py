"""Table statistics, either exact or estimated from mergeable sketches."""
