SELECT window_id, x_mean, y_mean, z_mean, x_sd, y_sd, z_sd, label, activity, position, subject
FROM motion_features
