"""The silver stage of the sales warehouse: join the sources and split them into a star schema."""
