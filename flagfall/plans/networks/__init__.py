"""Graph analyses of linked trip ids, census tracts and adjacent grid cells."""
