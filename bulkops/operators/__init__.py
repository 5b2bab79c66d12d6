"""Pure DataFrame transforms; they hold the semantics, and jobs apply them to tables."""
