"""Writers that publish new snapshots instead of deleting earlier output."""
