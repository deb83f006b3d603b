"""DataFrame transformations that build features and labels at user, product and pair grain."""
