"""Table-level building blocks: profiles, similarity, prediction, evaluation and statistics."""
