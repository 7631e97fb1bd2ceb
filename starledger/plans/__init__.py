"""The trading warehouse: staging views, dimension and fact tables, and the pipelines that build them."""
