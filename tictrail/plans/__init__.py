"""The model as a whole, the core analyses and views, reports and end-to-end flows."""
