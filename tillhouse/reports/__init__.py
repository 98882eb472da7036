"""Reports on the star schema: reporting views, trends, dashboard panels, returns and estimates."""
