"""Table loaders, readers of exported documents and result writers."""
