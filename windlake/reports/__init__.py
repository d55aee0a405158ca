"""Project, generation and restriction reports over the warehouse."""
