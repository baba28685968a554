"""Column-level building blocks: pure expressions that stay inside whole-stage codegen."""
