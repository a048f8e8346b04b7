"""Reports and worklists for logistics operations teams."""
