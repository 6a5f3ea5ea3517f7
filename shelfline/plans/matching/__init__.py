"""Entity resolution: match listings of the same product across different ids."""
