"""Load the exports as strings and cast them to typed columns."""
