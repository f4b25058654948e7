"""Writers: document collections with save modes, and text-line folders."""
