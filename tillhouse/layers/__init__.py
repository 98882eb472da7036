"""The Bronze, Silver and Gold layers and the jobs that move sales between them."""
