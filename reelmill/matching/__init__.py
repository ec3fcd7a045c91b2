"""Entity resolution for films and people across different spellings, years and ids."""
