"""DataFrame operators: single criteria, column selection, matching many code lists, previews and profiles."""
