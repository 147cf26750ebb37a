"""User journey analytics: funnels, navigation paths, searches and watchlists."""
