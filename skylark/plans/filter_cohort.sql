-- Feature rows of the walk / front cohort.
SELECT * FROM motion_features WHERE activity = 'walk' AND position = 'front'
