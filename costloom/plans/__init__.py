"""End-to-end workflows that orchestrate several of the other packages."""
