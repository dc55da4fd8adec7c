"""Table operators the marts are composed of."""
